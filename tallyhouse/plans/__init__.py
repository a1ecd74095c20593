"""Table definitions, warehouse materialisation and pipeline orchestration."""
