"""Record linkage between the civic address and road tables and the GIS address points."""
