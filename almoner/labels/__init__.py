"""Stage two, label generation: donor outcomes on or after an as-of date."""
