"""Direct and nested directory group membership."""
