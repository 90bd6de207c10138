"""Default parameters of the jobs.

Jobs take ``as_of`` instead of reading the clock, so a rerun gives the same
answer. ``DEFAULT_AS_OF`` is the reference time used when a caller gives none;
scheduled runs pass the run's own time.
"""

DEFAULT_AS_OF = "2026-03-01 00:00:00"

# Push admission limits: messages per client and clock minute, and body size.
RATE_LIMIT = 1000
MAX_BYTES = 5_242_880

# Longest payload the readings table stores, in characters.
MAX_PAYLOAD_CHARS = 64

# Device looked up by the single-device query when no code is given.
DEFAULT_DEVICE_CODE = "CZ101"
