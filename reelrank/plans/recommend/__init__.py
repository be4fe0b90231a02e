"""Similar-movie and personalised recommendations."""
