"""Stage three: cohorts, feature selection, training with MLlib, calibration and explanation."""
