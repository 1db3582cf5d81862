SELECT * EXCLUDE (layout) FROM {{linked_vials}} WHERE layout = '2006'
