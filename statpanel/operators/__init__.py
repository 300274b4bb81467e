"""operators of statpanel."""
