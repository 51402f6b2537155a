"""Plans that compose operators into jobs over a folder of landed tables."""
