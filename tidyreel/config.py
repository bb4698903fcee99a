"""Film-specific names, keys, patterns and thresholds used by the pipelines.

Everything the movie jobs need to know about the shape of the scraped
encyclopedia records, the catalog export and the ratings lives here, so the
generic operators stay free of film vocabulary.
"""

from __future__ import annotations

# Table names inside an input folder: ``<folder>/<name>.parquet``.
WIKI_TABLE = "wiki_records"
CATALOG_TABLE = "catalog_movies"
RATINGS_TABLE = "movie_ratings"
DELIVERIES_TABLE = "rating_deliveries"

# Record filter: a film record has one of these director keys, has the link
# key, and has none of the series keys.
DIRECTOR_KEYS = ["Director", "Directed by"]
LINK_KEY = "imdb_link"
SERIES_KEYS = ["No. of episodes"]

# The alternate-title keys that are folded into one ``alt_titles`` map.
ALT_TITLE_KEYS = [
    "Also known as", "Arabic", "Cantonese", "Chinese", "French",
    "Hangul", "Hebrew", "Hepburn", "Japanese", "Literally",
    "Mandarin", "McCune–Reischauer", "Original title", "Polish",
    "Revised Romanization", "Romanized", "Russian",
    "Simplified", "Traditional", "Yiddish",
]

# Alias keys per canonical key, highest priority first. The canonical key
# itself always ranks below every alias.
KEY_ALIASES = {
    "Writer(s)": ["Written by", "Story by", "Screenplay by", "Screen story by", "Adaptation by"],
    "Release date": ["Released", "Release Date", "Original release"],
    "Producer(s)": ["Producer", "Produced by"],
    "Composer(s)": ["Theme music composer", "Music by"],
    "Production company(s)": ["Productioncompany ", "Productioncompanies "],
    "Country": ["Country of origin"],
    "Director": ["Directed by"],
    "Distributor": ["Distributed by"],
    "Editor(s)": ["Edited by"],
    "Running time": ["Length"],
}

# The twelve English month names, January first.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

# Free-text patterns (Java regex). ``(?U)`` makes ``\s`` and ``\d`` Unicode
# aware, so a no-break space counts as a space; ``(?d)`` makes ``.`` stop only
# at ``\n``.
MONEY_FORM_ONE = r"[$]\s*\d+[.]?\d*\s*[mb]illi?on"
MONEY_FORM_TWO = r"[$]\s*\d{1,3}(?:[.,]\d{3})+(?!\s[mb]illion)"
MONEY_RANGE = r"[$].*[-–—](?![a-z])"
CITATION = r"\[\d+\]\s*"
_MONTH = "(?:" + "|".join(MONTH_NAMES) + ")"
DATE_FORM_ONE = _MONTH + r"\s[123]\d,\s\d{4}"
DATE_FORM_TWO = r"\d{4}.[01]\d.[123]\d"
DATE_FORM_THREE = _MONTH + r"\s\d{4}"
DATE_FORM_FOUR = r"\d{4}"
DURATION = r"(\d+)\s*(?:ho?u?r?s?\s*(\d*)|(m))"
MINUTES_ONLY = r"^\d*\s*minutes$"
MINUTES_PREFIX = r"^\d*\s*m"
IMDB_ID = r"tt\d{7}"

# Sparse-column rule: a column is kept only when nulls < ratio x rows.
SPARSE_NULL_RATIO = 0.9

# Wiki fields the movie pipeline reads. Protected from sparse-column removal.
WIKI_TEXT_FIELDS = {"url": "url", "imdb_link": "imdb_link", "title": "title"}
WIKI_LIST_FIELDS = {
    "language": "Language",
    "production_companies": "Production company(s)",
    "country": "Country",
    "distributor": "Distributor",
    "producers": "Producer(s)",
    "director": "Director",
    "starring": "Starring",
    "cinematography": "Cinematography",
    "editors": "Editor(s)",
    "writers": "Writer(s)",
    "composers": "Composer(s)",
    "based_on": "Based on",
}
WIKI_FREE_TEXT_KEYS = ["Box office", "Budget", "Release date", "Running time"]

# Catalog export columns, in file order; every one is read as text.
CATALOG_COLUMNS = [
    "adult", "belongs_to_collection", "budget", "genres", "homepage", "id",
    "imdb_id", "original_language", "original_title", "overview", "popularity",
    "poster_path", "production_companies", "production_countries",
    "release_date", "revenue", "runtime", "spoken_languages", "status",
    "tagline", "title", "video", "vote_average", "vote_count",
]

# Join-conflict rule: the encyclopedia date is after this while the catalog
# date is before the second one; such pairs are wrong matches.
CONFLICT_WIKI_AFTER = "1996-01-01"
CONFLICT_CATALOG_BEFORE = "1965-01-01"

# Half-star rating scale 0.5 .. 5.0 and the count-column name of each value.
RATING_VALUES = [x / 2 for x in range(1, 11)]


def rating_column(value: float) -> str:
    """``rating_<whole>_<tenth>``, e.g. 3.5 -> ``rating_3_5``."""
    whole = int(value)
    tenth = int(round((value - whole) * 10))
    return f"rating_{whole}_{tenth}"


RATING_COLUMNS = [rating_column(v) for v in RATING_VALUES]

# Plausible rating-time window, as UTC dates [lo, hi).
RATING_TIME_LO = "1995-01-01"
RATING_TIME_HI = "2018-01-01"

# The 31 columns of the movies table, in order.
MOVIES_COLUMNS = [
    "imdb_id", "kaggle_id", "title", "original_title", "tagline",
    "belongs_to_collection", "wikipedia_url", "imdb_link", "runtime", "budget",
    "revenue", "release_date", "popularity", "vote_average", "vote_count",
    "genres", "original_language", "overview", "spoken_languages", "country",
    "production_companies", "production_countries", "distributor", "producers",
    "director", "starring", "cinematography", "editors", "writers", "composers",
    "based_on",
]
