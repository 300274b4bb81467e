"""streaming of statpanel."""
