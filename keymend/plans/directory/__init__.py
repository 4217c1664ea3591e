"""Reports on the people in a directory snapshot and reconciliation with the personnel feed."""
