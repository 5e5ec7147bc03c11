"""Jobs that validate the score before it is used to drive ad spend."""
