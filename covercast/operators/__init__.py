"""Generic transformations for tables of entities, dates and measures, given their column names."""
