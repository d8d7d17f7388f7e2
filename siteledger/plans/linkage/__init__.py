"""Record linkage for variants, branches, networks and successors."""
