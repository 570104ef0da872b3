"""DataFrame-in, DataFrame-out operators of the growth models, serving tables and loads."""
