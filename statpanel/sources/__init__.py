"""sources of statpanel."""
