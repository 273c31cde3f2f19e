"""Fixed category lists and thresholds that define the features."""

# The internal test account. Its telemetry counts toward device features, but it is never underwritten.
INTERNAL_USER_ID = 1

# Hour range [start, end) of each day period; all other hours are night.
DAYTIME_HOURS = {"Morning": (7, 12), "Afternoon": (12, 17), "Evening": (17, 22)}
NIGHT = "Night"
DAY_PERIODS = (*DAYTIME_HOURS, NIGHT)

# An inactivity gap of at least this many seconds ends a session.
SESSION_GAP_SECONDS = 1801

# Labels for a user's location classes and timing classes.
CLASSES = (0, 1, 2)

# Fallback bucket for brands and carriers without a dedicated feature.
OTHER = "Other"

# Handset brands with dedicated features. Matching is exact.
BRANDS = ("oneplus", "oppo", "poco", "realme", "redmi", "samsung", "vivo", "xiaomi")
BRAND_BUCKETS = (OTHER, *BRANDS)

# Mobile carriers with dedicated features.
CARRIERS = ("AIRTEL", "BSNL", "JIO", "VODAFONE")
CARRIER_BUCKETS = tuple(sorted((*CARRIERS, OTHER)))

# Regex patterns that identify each carrier in a normalized carrier string, in priority order.
CARRIER_PATTERNS = {
    "JIO": "JIO",
    "AIRTEL": "AIRT",
    "VODAFONE": "VODA|IDEA|^(?!.*SERVICE).*VI",
    "BSNL": "BSNL",
    "MTNL": "MTNL",
}

# App pages with dedicated features, in feature table column order.
PAGES = (
    "app",
    "device",
    "documents",
    "files",
    "giftcards",
    "gold",
    "home",
    "payments",
    "qr",
    "recharges",
    "session",
    "shopping",
    "subscriptions",
    "virtual_cards",
    "contacts",
    "notifications",
    "onboarding",
    "references",
    "referrer",
    "repayments",
    "service",
)
HOME_PAGE = "home"

# URL tokens mapped to the home page: the account page, and paths requested by web scanners and broken links.
HOME_TOKENS = (
    "user",
    "users",
    "_metrics",
    "shop",
    "document",
    "sito",
    "cms",
    "site",
    "wp",
    "wp1",
    "wp2",
    "media",
    "test",
    "news",
    "2018",
    "2019",
    "website",
    "wordpress",
    "web",
    "blog",
    "xmlrpc.php",
    "wp-includes",
    "aws.yml",
    "phpunit",
    "phpinfo",
    "credentials",
    "default",
    "main.installer.php",
    "docum=",
    "config",
    "sync",
    "=",
    "favicon.ico",
    "HEAD",
    "nan",
)

# Prefixes of placeholder locales ('nan', 'und', 'unknown'), and the language they default to.
UNKNOWN_LANGUAGES = ("na", "un")
DEFAULT_LANGUAGE = "en"

# Keys of a geocoded address that indicate the place type.
ADDRESS_KEYS = (
    "county",
    "suburb",
    "city",
    "town",
    "village",
    "city_district",
    "neighbourhood",
)

# Event columns and their aliases in the source documents, in priority order.
FIELD_SPELLINGS = {
    "event_id": ("_id", "id"),
    "updated_at": ("updatedAt", "updatedat"),
    "os_version": ("os-version", "os_version"),
    "locale": ("preferred-locale", "preferred_locale"),
    "battery": ("battery", "battery-level"),
    "battery_state": ("battery_state", "battery-state"),
    "pin_or_fingerprint_set": (
        "pin_or_fingerprint_set",
        "pin-or-fingerprint-set",
        "Pinorfingerprintset",
        "Pin Or Fingerprint Set",
    ),
    "memory_used": (
        "memory_used",
        "memory-used",
        "Memoryused",
        "Memory Used",
        "Memory used",
    ),
    "memory_total": (
        "memory_total",
        "memory-total",
        "Memorytotal",
        "Memory Total",
        "Memory total",
    ),
    "disk_total": ("disk_total", "disk-total", "Disktotal", "Disk Total"),
    "disk_available": (
        "disk_available",
        "disk-available",
        "Diskavailable",
        "Disk Available",
    ),
    "speed": ("speed", "Speed"),
    "altitude": ("altitude", "Altitude"),
}
