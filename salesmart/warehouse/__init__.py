"""The persisted star schema: table definitions and the loads that populate and maintain them."""
