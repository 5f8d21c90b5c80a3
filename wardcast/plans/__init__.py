"""Pipeline jobs that connect operators to sources and stage tables, from extraction to the dashboard export."""
