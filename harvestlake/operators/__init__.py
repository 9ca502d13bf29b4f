"""DataFrame-to-DataFrame transforms, one module per business area."""
