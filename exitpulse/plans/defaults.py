"""Default parameters of the jobs.

AS_OF is the report time used when a caller gives none: the last full hour
of the example post stream (2025-10-20 to 2025-11-03 UTC). Production
callers pass the current time instead.
"""

AS_OF = "2025-11-02 22:00:00"
DAILY_AS_OF = "2025-11-02 00:00:00"
REFRESH_CAP = 30000
TOP_K = 20
REPORT_COUNTRY = "poland"
REPORT_GRANULARITY = "HOUR"
BETWEEN_BEGIN = "2025-10-25 00:00:00"
BETWEEN_END = "2025-10-28 00:00:00"
BEFORE_T = "2025-10-21 00:00:00"
WANTED_COUNTRIES = ("HUNGARY", "POLAND")
