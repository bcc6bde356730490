"""Domain constants used as default arguments throughout the library.

They describe the job board's taxonomy and the analyst's choices (which
specializations count as IT, which roles are not IT, which catalogue
categories are out of scope).  Every operator takes them as parameters.
"""

# The seven fields that only the detail record of a posting carries; a posting
# whose seven fields are all null is a "stub" from a search page.
DETAIL_COLUMNS = (
    "employment",
    "experience",
    "key_skills",
    "specializations",
    "professional_roles",
    "languages",
    "description",
)

# Nested posting fields stored as Python-literal text in the shards.
NESTED_COLUMNS = (
    "salary",
    "employment",
    "schedule",
    "experience",
    "key_skills",
    "specializations",
    "professional_roles",
    "languages",
    "area",
    "employer",
    "snippet",
)

# Specialization tree: the IT category and the ids outside it that are
# treated as IT as well.
IT_SPECIALIZATION_CATEGORY = "1"
IT_EXTRA_SPECIALIZATIONS = ("12.92", "14.91", "15.93", "8.356", "9.94")
IT_PROFESSIONAL_ROLE_CATEGORY = "11"

# Specializations of IT postings that sit outside the IT category, mapped onto
# their IT equivalents (source id -> IT id).
IT_RECODE_MAP = {
    "3.328": "1.327",
    "5.27": "1.25",
    "8.356": "1.110",
    "9.94": "1.89",
    "12.92": "1.89",
    "15.389": "1.225",
    "15.93": "1.89",
    "20.233": "1.274",
    "25.381": "1.82",
}

# Specializations whose skills are extracted for a closer look.
STUDIED_SPECIALIZATIONS = ("1.50", "1.211", "1.295", "1.270")

# Professional roles that mark a posting as not IT (the default block list).
BLOCKED_ROLES = (128, 86, 55, 41, 115, 141, 103, 4, 85, 97, 5, 17, 21)

# Net-to-gross factor (13% income tax) for salaries quoted net.
GROSS_FACTOR = 1.13

# Title normalization: Latin "1c" is the Cyrillic product name "1с"; the
# assessor-tester phrase is one profession.
TITLE_REPLACEMENTS = (("1c", "1с"), ("тестировщик (асессор)", "асессор-тестировщик"))

# Default experience level for postings that state none ("no experience").
DEFAULT_EXPERIENCE = "Нет опыта"

# Catalogue: categories out of scope, price ceiling, earliest start date.
EXCLUDED_COURSE_CATEGORIES = ("Детям", "Образ жизни", "Создание контента")
MAX_COURSE_PRICE = 420000
MIN_COURSE_DATE = "2021-09-01"
CATALOGUE_HOST = "https://courses.example.test"
TOP_SCHOOLS = 13

# Crawl limits: postings per capped query, days per first request window.
POSTINGS_PER_QUERY_CAP = 2000
QUERY_WINDOW_DAYS = 64

# Shards and pages at or below these sizes hold no data.
MIN_SHARD_BYTES = 200
MIN_EMPLOYER_PAGE_BYTES = 65

# Token characters turned into spaces before tokenizing terms and course
# texts; ".", "+", "#" and "*" survive so that "c#" and "c++" stay words.
TOKEN_PUNCTUATION = "-!@\"“’«»$%&'(),/:;<=>?^_`{|}~[]"
TOKEN_ALIASES = (("c++", "cплюс"), ("1c", "1с"))

# Extra stop token besides the Russian stop-word list.
EXTRA_STOP_TOKENS = ("nan",)

# Quantile bands for matched course prices.
PRICE_BAND_QUANTILES = (0.05, 0.1, 0.15, 0.2)
