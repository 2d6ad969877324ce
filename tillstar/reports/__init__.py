"""The nine business reports and smaller breakdowns built on the star schema."""
