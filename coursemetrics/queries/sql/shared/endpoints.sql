-- The web service functions: short name, id parameter, and the lists that lead to the records.
SELECT * FROM (VALUES
    ('core_course_get_contents', 'modules', NULL, NULL, true, 'modules'),
    ('core_enrol_get_enrolled_users', 'roster', NULL, NULL, true, NULL),
    ('mod_quiz_get_quizzes_by_courses', 'quizzes', NULL, 'quizzes', true, NULL),
    ('mod_quiz_get_user_attempts', 'quiz attempts', 'quizid', 'attempts', true, NULL),
    ('mod_assign_get_assignments', 'assignments', NULL, 'courses', false, 'assignments'),
    ('mod_assign_get_grades', 'grades', NULL, 'assignments', false, 'grades'),
    ('mod_assign_get_submissions', 'submissions', 'assignmentids[0]', 'assignments', false, 'submissions'),
    ('mod_h5pactivity_get_h5pactivities_by_courses', 'h5p activities', NULL, 'h5pactivities', true, NULL),
    ('mod_h5pactivity_get_user_attempts', 'h5p attempts', 'h5pactivityid', 'attempts', true, NULL),
    ('mod_h5pactivity_get_results', 'h5p results', 'h5pactivityid', 'results', false, NULL),
    ('mod_forum_get_forums_by_courses', 'forums', NULL, NULL, true, NULL),
    ('mod_forum_get_forum_discussions', 'discussions', 'forumid', 'discussions', true, NULL),
    ('mod_forum_get_discussion_posts', 'posts', 'discussionid', 'posts', true, NULL),
    ('mod_data_get_databases_by_courses', 'databases', NULL, 'databases', true, NULL),
    ('mod_data_get_entries', 'entries', 'databaseid', 'entries', false, NULL)
) AS known(wsfunction, endpoint, item_parameter, outer_list, may_be_bare, inner_list)
