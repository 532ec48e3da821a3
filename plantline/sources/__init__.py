"""Reading source tables and keeping job tables in a lake folder."""
