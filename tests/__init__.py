"""Library tests. All generated patients, timestamps and values are synthetic."""
