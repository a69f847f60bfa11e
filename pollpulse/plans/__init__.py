"""Jobs: functions of (spark, source_dir[, out_dir]) that read the raw dump and return a DataFrame."""
