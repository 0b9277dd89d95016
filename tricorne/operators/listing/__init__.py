"""Triangle joins: ``out_lists`` handles exact searches at any scale, and ``colors`` is only used to recount samples."""
