"""Generic DataFrame operators, independent of health data. All avoid concentrating a hot key in a single task."""
