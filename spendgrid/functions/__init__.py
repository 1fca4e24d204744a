"""Column expressions: calendar and fiscal periods, staff rules, vendor keys, money text."""
