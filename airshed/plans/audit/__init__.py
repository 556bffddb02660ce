"""Pipeline audits covering data loss, late data, cursors and the registry."""
