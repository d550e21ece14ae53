"""Jobs that move data from one lake layer to the next."""
