SELECT * EXCLUDE (layout) FROM {{link_decisions}} WHERE layout = '2009_2011'
