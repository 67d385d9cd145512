"""Ready-made jobs: each reads the raw tables under a folder and returns a
DataFrame.  Parameters default to the warehouse's usual settings and can be
passed explicitly."""
