"""Business reports implemented as DataFrame transformations, with no storage I/O."""
