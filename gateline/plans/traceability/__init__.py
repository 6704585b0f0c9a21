"""Jobs that trace component serial numbers across units."""
