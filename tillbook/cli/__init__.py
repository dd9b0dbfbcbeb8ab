"""Command-line interface with one subcommand per job, for interactive and scheduled runs."""
