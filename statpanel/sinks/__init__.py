"""sinks of statpanel."""
