"""Rankings of the top-rated movies per genre."""
