"""DataFrame-to-DataFrame operators of the extract, transform and load stages."""
