"""DataFrame operators: cleaning, scaling, clustering, linkage, outliers, profiles, audits."""
