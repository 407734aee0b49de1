"""Stage two: point-in-time features built from each donor's history before an as-of date."""
