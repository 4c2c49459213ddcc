"""Risk monitoring: rules, velocity, trends and customers linked by shared devices."""
