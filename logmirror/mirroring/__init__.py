"""Jobs that mirror a stored log, plus standalone jobs for each mirroring stage."""
