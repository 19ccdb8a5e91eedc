"""Standard property management reports and their SQL definitions."""
