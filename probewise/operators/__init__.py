"""DataFrame operators of the method: annotation, background, normalization, polish, quality."""
