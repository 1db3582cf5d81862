SELECT * FROM {{comment_vials}}
