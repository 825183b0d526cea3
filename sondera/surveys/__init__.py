"""DataFrame transformations for cleaning, auditing and analyzing satisfaction surveys."""
