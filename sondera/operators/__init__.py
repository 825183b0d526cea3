"""Generic DataFrame operators with no survey- or site-specific logic."""
