"""functions of statpanel."""
