"""plans of statpanel."""
