"""DataFrame-to-DataFrame transforms: raw cleaning through reports and checks."""
