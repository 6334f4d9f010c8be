"""Business constants shared by every job.

Values here define the KPIs; changing one changes published figures.
"""

from __future__ import annotations

# The business day is the calendar day in UTC+8.
UTC_OFFSET_HOURS = 8

# Snapshot date used when a job is not told which one to read.
DEFAULT_SNAPSHOT_DT = "20250428"

# Staff job codes that must take the daily health check.
CHECKED_JOB_CODES = ("1", "2", "4", "5")

# A sample is compliant when kept at least this many hours.
RETENTION_HOURS = 48

# Hand-finding codes reported by the check devices and their labels, as shown
# to inspectors (code, label).
HAND_FINDING_LABELS = {
    "Wound": "创伤",
    "NailColor": "指甲油",
    "LongNail": "长指甲",
    "GrayNail": "灰指甲",
    "Plaster": "创口贴",
    "Plaster1": "横向创口贴",
    "Plaster2": "纵向创口贴",
    "Glove": "手套",
    "Chilblain": "冻疮",
    "Breacelet": "手镯手链",
    "Watch": "手表",
    "Ring": "戒指",
}

# Prefixes of the two hand sides in the finding text: palm, then back.
PALM_PREFIX = "手心:"
BACK_PREFIX = "手背:"

# Decimal type used to compare quantities held as text.
QUANTITY_DECIMAL = (38, 10)
