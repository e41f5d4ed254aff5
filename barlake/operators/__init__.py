"""DataFrame -> DataFrame operators over landed records, bars and decisions."""
