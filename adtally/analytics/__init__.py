"""Reports over facts, rollups and topics, implemented as DataFrame transformations."""
