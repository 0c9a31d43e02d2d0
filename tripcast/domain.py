"""Domain constants for booking prediction: class labels, placeholders and category mappings."""

from datetime import date

# Destinations in class-index order. NDF means no booking; other is an unlisted country.
CLASSES = ("AU", "CA", "DE", "ES", "FR", "GB", "IT", "NDF", "NL", "PT", "US", "other")
NO_BOOKING = "NDF"
DOMINANT_CLASSES = ("NDF", "US")

# One model scores all users; the other scores only users with session events.
ALL_USERS_MODEL = "no_session"
SESSION_MODEL = "session"
MODEL_NAMES = (ALL_USERS_MODEL, SESSION_MODEL)

# The tracking system's missing-value placeholders. For users, "untracked" is a valid value.
UNKNOWN = "-unknown-"
USER_PLACEHOLDERS = (UNKNOWN,)
EVENT_PLACEHOLDERS = (UNKNOWN, "untracked")

# Label used when null is treated as a category.
NULL_LABEL = "nan"

# Ages strictly between the limits are valid and capped; all others are imputed with the fill value.
AGE_LIMITS = (14, 110)
AGE_CAP = 80.0
AGE_FILL_VALUE = 34.0

# First activity falls within SIGNUP_YEARS for labelled users, and on or after SCORING_START
# for users to be scored.
SIGNUP_YEARS = (2010, 2014)
SCORING_START = date(2014, 7, 1)
# Backtests hold out the labelled users first active on or after this date.
BACKTEST_START = date(2014, 5, 1)

# Device classes and the raw device types in each.
DEVICE_CLASSES = {
    "Desktop": ("Chromebook", "Linux Desktop", "Mac Desktop", "Windows Desktop"),
    "Phone": (
        "Android Phone",
        "Blackberry",
        "iPhone",
        "iPodtouch",
        "Opera Phone",
        "Windows Phone",
    ),
    "Tablet": ("iPad Tablet", "Tablet"),
    "other": (UNKNOWN,),
    "unknown": ("Android App Unknown Phone/Tablet",),
}

# Common browsers are left unchanged; rare ones are grouped as "other".
COMMON_BROWSERS = (
    "Android Browser",
    "Chrome",
    "Chrome Mobile",
    "Firefox",
    "IE",
    "Mobile Safari",
    "Safari",
    NULL_LABEL,
)
RARE_BROWSERS = (
    "AOL Explorer",
    "Apple Mail",
    "Avant Browser",
    "BlackBerry Browser",
    "Chromium",
    "CoolNovo",
    "Googlebot",
    "IceDragon",
    "IceWeasel",
    "IE Mobile",
    "Iron",
    "Maxthon",
    "Mobile Firefox",
    "Mozilla",
    "Opera",
    "Opera Mini",
    "Outlook 2007",
    "Pale Moon",
    "RockMelt",
    "SeaMonkey",
    "Silk",
    "SiteKiosk",
    "Sogou Explorer",
    "TenFourFox",
    "TheWorld Browser",
    "Yandex.Browser",
)

# Common affiliate providers are left unchanged; rare ones are grouped as "minority".
COMMON_PROVIDERS = (
    "bing",
    "direct",
    "email-marketing",
    "facebook",
    "facebook-open-graph",
    "google",
    "other",
    "padmapper",
    "yahoo",
)
RARE_PROVIDERS = (
    "baidu",
    "craigslist",
    "daum",
    "gsp",
    "meetup",
    "naver",
    "vast",
    "yandex",
)

# User sign-up attributes, excluding age and dates.
USER_ATTRIBUTES = (
    "gender",
    "signup_method",
    "signup_flow",
    "language",
    "affiliate_channel",
    "affiliate_provider",
    "first_affiliate_tracked",
    "signup_app",
    "first_device_type",
    "first_browser",
)
TEXT_ATTRIBUTES = tuple(name for name in USER_ATTRIBUTES if name != "signup_flow")
# The models exclude the sign-up method because its distribution is similar across destinations.
ENCODED_ATTRIBUTES = tuple(name for name in TEXT_ATTRIBUTES if name != "signup_method")
