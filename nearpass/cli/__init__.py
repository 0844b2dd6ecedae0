"""Command-line interface with one subcommand per job, for use with cron or any other scheduler."""
