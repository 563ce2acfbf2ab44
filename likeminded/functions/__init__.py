"""Column expressions and formulas. All are built-ins that work with ANSI mode on or off."""
