"""Script, relink and audit database logins and users across a fleet of servers."""
