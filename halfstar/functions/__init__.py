"""Column expressions. All of them work with ANSI mode on or off and in any session time zone."""
