"""Jobs that report comment grammar coverage per season and the text that fails to parse."""
