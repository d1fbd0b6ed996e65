"""Credit limits: profile card accounts, model the limit and forecast it for new data."""
