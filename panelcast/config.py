"""Default parameters of the growth models.

Every operator takes these as keyword arguments; the values here are the defaults
a weekly build uses.
"""

from __future__ import annotations

import datetime as _dt

# First week of the indexed series (the SERIES window).
SERIES_START = _dt.date(2026, 5, 10)

# Size bands on starting listeners: (label, inclusive lower bound), sort order 1..7.
SIZE_BANDS = (
    ("<10k", 0),
    ("10k-50k", 10_000),
    ("50k-100k", 50_000),
    ("100k-250k", 100_000),
    ("250k-500k", 250_000),
    ("500k-1M", 500_000),
    ("1M+", 1_000_000),
)
BAND_LABELS = tuple(label for label, _ in SIZE_BANDS)
# Bands 1..4 are "small", 5..7 "large" (the split is at 250k listeners).
SMALL_BAND_MAX_SORT = 4

MIN_WEEKS_FOR_GROWTH = 6
MIN_ARTISTS_PER_GENRE = 50
MIN_COHORT_SIZE = 20
MAX_SIMILAR_PER_ARTIST = 20
LEADERBOARD_FLOOR = 1000
LEADERBOARD_SIZE = 50
FAST_GROWER_START_FLOOR = 5000
INSUFFICIENT_WEEKS = 3
CHART_PAGE_SIZE = 5

SEARCH_THRESHOLD = (3, 10)      # similarity >= 3/10 matches a search
SUGGEST_THRESHOLD = (3, 20)     # similarity >= 3/20 is offered as a suggestion
SEARCH_DEFAULT_LIMIT, SEARCH_MAX_LIMIT = 10, 25
LEADERBOARD_DEFAULT_LIMIT, LEADERBOARD_MAX_LIMIT = 20, 50
SEARCH_MIN_CHARS, SEARCH_MAX_CHARS = 2, 64

LEADERBOARD_METRICS = ("fastest_growing_pct", "biggest_listener_gain", "most_listeners")
COHORT_TYPES = ("all", "size_band", "genre")

RATE_WINDOW_SECONDS = 60
RATE_MAX_HITS = 30

# Tags from the top-tags chart that describe something other than a genre.
TAG_STOPLIST = (
    "seen live", "female vocalists", "female vocalist", "male vocalists", "bookmark",
    "favorites", "albums i own", "love", "beautiful", "cover", "mellow", "guitar",
    "piano", "80s", "90s", "00s", "70s", "60s",
)
TAG_VOCABULARY_LIMIT = 100

# Body error codes of the music API: worth retrying, and "artist not found".
RETRYABLE_BODY_ERRORS = (8, 11, 16, 29)
NOT_FOUND_ERROR = 6
RETRYABLE_HTTP = (429, 500, 502, 503, 504)

DEAD_ERROR_CODE = 6
RETRY_ERROR_CODE = -1
