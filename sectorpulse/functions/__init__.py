"""Column expressions for the feed's text formats. All are built-in functions and give null instead of failing."""
