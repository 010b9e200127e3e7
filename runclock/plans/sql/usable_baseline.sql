SELECT * FROM baseline WHERE isfinite(seconds)
