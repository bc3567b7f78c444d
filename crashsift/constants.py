"""Codes, thresholds and fixed strings of the crash-investigation data."""

# Release years that share one file layout; the search covers them by default.
RELEASE_YEARS = tuple(range(2017, 2025))

# Years whose format-catalogue file is looked for when building the lookups.
CATALOG_YEARS = tuple(range(2017, 2026))

# The six searchable damage planes, in display order.
SEARCH_PLANES = ("F", "B", "L", "R", "T", "U")

# Damage-plane codes and their labels: the six planes plus noncollision,
# unknown and not-a-motor-vehicle.
PLANE_LABELS = (
    ("F", "Front"),
    ("B", "Back"),
    ("L", "Left"),
    ("R", "Right"),
    ("T", "Top"),
    ("U", "Undercarriage"),
    ("N", "Noncollision"),
    ("9", "Unknown"),
    ("0", "Not a motor vehicle"),
)

# Delta-V is stored in km/h and reported in mph.
KMH_TO_MPH = 0.621371

# Damage-classification delta-V code meaning "unknown".
CDC_UNKNOWN_DV = 999.0

# Recorder delta-V component codes meaning "invalid" (999 is a real reading).
EDR_SENTINELS = (888.0, 997.0)

# Recorder collection status codes.
EDR_OBTAINED = 1
EDR_NO_EVENT_RECORDED = 2

# Recorder value reported when the recorder was read but held no event (mph).
EDR_NO_EVENT_MPH = 5.0

# CDCEVENT codes that tie a recorded event to the crash: 1-30 and 95.
RELATED_EVENT_RANGE = (1, 30)
RELATED_EVENT_EXTRA = 95

# OBJCONT 1-30 names the struck vehicle's number in the case.
VEHICLE_OBJCONT_RANGE = (1, 30)

# From this release on, OBJCLASS = 1 (not OBJCONT) says the object was a vehicle.
OBJCLASS_FIRST_YEAR = 2024
OBJCLASS_VEHICLE = 1

# Recorder notes; the dashes are U+2014.
NOTE_NO_EVENT = "EDR: No event recorded (<5 mph)"
NOTE_CONFIRMED = "EDR: Confirmed event"
NOTE_SINGLE_UNCERTAIN = "EDR: Single event, relatedness uncertain — verify on CrashViewer"
NOTE_MULTIPLE = "EDR: Multiple events — verify on CrashViewer"
NOTE_MATCHED = "EDR: Matched to CDC event"
NOTE_NO_MATCH = "EDR: No matching event"

# Address of the public case viewer; a case id is appended to it.
CASE_VIEWER_PREFIX = "https://viewer.example/case/"

# Label shown for a search without a damage plane.
ANY_PLANE = "Any"

# Vehicle key: a case number means another case in another release year.
VEHICLE_KEY = ("YEAR", "CASEID", "VEHNO")

# Columns of a search result, in order.
RESULT_COLUMNS = (
    "CASEID", "VEHNO", "MAKE", "MODEL", "MODELYR", "VIN", "DAMAGE_PLANE",
    "CDC_DV_MPH", "EDR_DV_MPH", "EDR_NOTE", "CRASHVIEWER_URL",
)
