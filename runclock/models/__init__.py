"""Statistical models fitted over the tasks, stages and breakdowns of many runs."""
