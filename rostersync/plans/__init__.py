"""Jobs that read, transform and write: sync runs, the daily stats job and the avatar job."""
